WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), named AS (
    SELECT doc_id, len(words) AS n_words, list_filter([
        {'start': place - 1, 'label': CASE
            WHEN words[place:place + 1] = ['mit', 'license'] THEN 'mit'
            WHEN words[place:place + 1] = ['apache', 'license'] THEN 'apache'
            WHEN words[place:place + 2] = ['general', 'public', 'license'] THEN 'gpl'
        END}
        FOR place IN generate_series(1, len(words))
    ], lambda found: found.label IS NOT NULL) AS places
    FROM worded
)
SELECT doc_id, n_words, len(places) AS n_base, places[1].start AS first_word, places[-1].start AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([found.label FOR found IN places])), ','), '') AS base_labels
FROM named
