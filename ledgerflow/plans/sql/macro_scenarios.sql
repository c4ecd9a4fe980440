SELECT 'Base' AS scenario, bank_rate, cpi, sector_index FROM latest_macro_row
UNION ALL SELECT 'Stress', bank_rate + 0.0075, cpi * 1.05, sector_index * 0.92 FROM latest_macro_row
UNION ALL SELECT 'Upside', bank_rate - 0.0025, cpi * 0.98, sector_index * 1.05 FROM latest_macro_row
