SELECT * FROM detail_rows
