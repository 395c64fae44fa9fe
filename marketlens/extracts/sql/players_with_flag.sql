SELECT * FROM players WHERE payer = 1
