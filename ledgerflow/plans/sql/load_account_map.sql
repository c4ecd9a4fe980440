SELECT * EXCLUDE (n_code) FROM account_rows
