"""Business reports on the star schema. Amounts are exact decimals as booked, never capped."""
