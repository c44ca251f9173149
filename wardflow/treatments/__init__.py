"""Drug and ventilation episodes over time, and how readings relate to them."""
