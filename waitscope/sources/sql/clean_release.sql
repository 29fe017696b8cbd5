-- The current release as typed and flagged fact rows, without subtotals.
SELECT * EXCLUDE (p50_tenths, p90_tenths, quarter_index, is_subtotal, waiting_text, raw)
FROM $fact_rows
