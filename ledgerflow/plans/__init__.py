"""Report queries and end-to-end jobs over a landing folder."""
