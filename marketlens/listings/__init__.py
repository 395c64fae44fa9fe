"""Property listing data cleaning and reports on prices and time on market."""
