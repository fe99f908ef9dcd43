WITH audit AS (
    SELECT *, abs(qtd_raw::BIGINT - qtd_bronze) AS gap, lead(written_at) OVER series AS next_at,
        count(*) FILTER (qtd_raw = qtd_bronze) OVER series AS agreements
    FROM audit_reports
    WHERE qtd_raw IS NOT NULL AND qtd_bronze IS NOT NULL AND NOT (qtd_raw = 0 AND qtd_bronze = 0)
    WINDOW series AS (PARTITION BY catalog_name, report_name, nome_schema, nome_table ORDER BY written_at)
)
SELECT catalog_name, report_name, nome_schema, nome_table, min(written_at) AS first_seen, max(written_at) AS last_seen,
    count(*) AS audits, max(gap) AS worst_gap, last(next_at ORDER BY written_at) AS healed_at
FROM audit
WHERE gap > 0
GROUP BY catalog_name, report_name, nome_schema, nome_table, agreements
