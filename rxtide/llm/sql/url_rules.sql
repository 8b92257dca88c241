WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
), rules (site, folder) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
)
SELECT page_id, host, path, arg_max(site || folder, length(site || folder)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
GROUP BY page_id, host, path
