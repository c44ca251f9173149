"""Join raw readings, lab results, notes, diagnoses and treatment episodes to ICU stays."""
