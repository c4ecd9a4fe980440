SELECT gl_account, account_name, fs_line_item, section, subsection, display_order, sign, is_kpi_numerator, is_kpi_denominator
FROM account_rows WHERE statement = 'P&L'
