"""Study extracts, data releases and subject withdrawal."""
