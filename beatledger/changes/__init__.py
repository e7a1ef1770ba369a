"""Change data capture (CDC) processing for incident inserts, updates and deletes."""
