-- The raw rows that can't be typed, with their reasons.
SELECT unnest(raw), reason FROM $parsed_release WHERE reason IS NOT NULL AND NOT is_subtotal
