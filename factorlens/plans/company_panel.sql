-- uses: stored_panel_import, member_sector_pairs
-- Stored panel rows under each company and sector that their symbol was listed with.
SELECT m.symbol, m.company, m.sector, p.* EXCLUDE (symbol)
FROM member_sector_pairs m
LEFT JOIN (
    SELECT s.* FROM stored_panel_import s
    WHERE s.retrieved_date = (SELECT max(n.retrieved_date) FROM stored_panel_import n
                              WHERE n.symbol = s.symbol AND n.retrieved_sys_date = s.retrieved_sys_date)
) p ON p.symbol = m.symbol
