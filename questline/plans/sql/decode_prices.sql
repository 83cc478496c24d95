SELECT * FROM prices_decoded
