"""Reading the raw tables, and checks and clean-up of raw rows."""
