-- Every match of the default link pattern in each index page, without its closing quote.
WITH m AS (SELECT page_url, regexp_extract_all(html, 'scan\.log"') AS found FROM index_pages)
SELECT page_url, (generate_subscripts(found, 1) - 1)::INT AS match_no,
       page_url || left(unnest(found), length(unnest(found)) - 1) AS url
FROM m
