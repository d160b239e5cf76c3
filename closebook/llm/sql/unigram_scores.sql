-- All columns of language_model_scores but the trigram score. DuckDB has no CRC-32, so it is worked out bit by bit.
WITH folded AS (
    SELECT doc_id, text, xor(list_reduce(
        list_transform(string_split(doc_id::VARCHAR, ''), lambda digit: ascii(digit)::BIGINT),
        lambda crc, byte: list_reduce(
            range(8), lambda state, step: xor(state >> 1, (state & 1) * 3988292384), xor(crc, byte)),
        4294967295), 4294967295) % 7 = 2 AS held_out
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM folded
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out,
       count(*) AS n_tokens,
       count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
