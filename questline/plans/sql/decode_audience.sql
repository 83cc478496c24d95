SELECT * FROM audience_decoded
