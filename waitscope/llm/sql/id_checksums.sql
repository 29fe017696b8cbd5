-- The CRC-32 of each document's id as text, bit by bit. 3988292384 is the reflected polynomial.
WITH RECURSIVE steps (doc_id, bits, register) AS (
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, bits + 1, xor(
        register >> 1,
        3988292384 * (xor(register, ascii(substr(doc_id::VARCHAR, bits // 8 + 1)) >> (bits % 8)) & 1)
    )
    FROM steps WHERE bits < 8 * length(doc_id::VARCHAR)
)
SELECT doc_id, xor(register, 4294967295) AS checksum FROM steps WHERE bits = 8 * length(doc_id::VARCHAR)
