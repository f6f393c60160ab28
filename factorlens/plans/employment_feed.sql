-- Head counts per symbol dated by filing date.
WITH emp AS (
    SELECT DISTINCT symbol, filing_date AS date, cik, employee_count, NULL AS _pad FROM employee_filings
), emp_bad AS (
    SELECT symbol FROM emp GROUP BY symbol, date HAVING count(*) > 1
), emp_clean AS (
    SELECT * FROM emp WHERE symbol NOT IN (SELECT symbol FROM emp_bad)
)
SELECT symbol, date, employee_count FROM emp_clean
