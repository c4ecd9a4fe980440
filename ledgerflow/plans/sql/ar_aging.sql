SELECT * FROM ar_aging_rows
