SELECT * FROM players_decoded
