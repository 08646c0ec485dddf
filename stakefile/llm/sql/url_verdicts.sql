WITH rules (rule_verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           nullif(regexp_extract(host, '(?:^|\.)((?:[^.]*-)?(?:adult|porn|xxx|escort|casino|bets'
               || '|betting|poker|slots|pills|viagra|ads|adserver|tracker|spam|malware|phishing'
               || '|warez)(?:[-.].*)?)$', 1), '') AS blocked_domain
    FROM pages
)
SELECT page_id, host, path,
       rule_host || rule_path AS rule,
       coalesce(rule_verdict, if(blocked_domain IS NULL, 'allow', 'block')) AS verdict,
       blocked_domain
FROM urls LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
