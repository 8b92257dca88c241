WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, sha256('7:' || doc_id) AS digest,
           regexp_extract_all(coalesce(text, ''), '[^\n]*\n|[^\n]+') AS lines
    FROM documents
), drawn AS (
    SELECT *, len(lines) AS n,
           ('0x' || digest[1:8])::BIGINT % (len(lines) + 1) AS one,
           ('0x' || digest[9:16])::BIGINT % (len(lines) + 1) AS other,
           CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') THEN 'plain'
                WHEN ('0x' || digest[25:32])::BIGINT % 100 < 50 THEN 'spm'
                ELSE 'psm' END AS form
    FROM split
), cut AS (
    SELECT *, coalesce(array_to_string(lines[1:least(one, other)], ''), '') AS prefix,
           coalesce(array_to_string(lines[least(one, other) + 1:greatest(one, other)], ''), '') AS middle,
           coalesce(array_to_string(lines[greatest(one, other) + 1:], ''), '') AS suffix
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form != 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form != 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE text END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM cut
