SELECT * FROM closed_shares WHERE fbi_percentage > 60
