"""Reading the booking, weather and message tables, JSON lines, and the tables jobs write."""
