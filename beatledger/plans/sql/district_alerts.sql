SELECT * FROM archive_shares WHERE fbi_percentage > 60
