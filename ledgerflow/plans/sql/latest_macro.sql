SELECT * FROM latest_macro_row
