"""Entity resolution for search terms and listing titles that refer to the same shoe."""
