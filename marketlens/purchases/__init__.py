"""Game economy analytics: payers, item sales and buyer behaviour over time."""
