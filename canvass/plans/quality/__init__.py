"""Primary-key, not-null, width and foreign-key checks for stores that do not enforce them."""
