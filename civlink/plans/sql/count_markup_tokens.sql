-- Markup tokens per page: the number of '<' characters.
SELECT page_id, CAST(sum(coalesce(length(html) - length(replace(html, '<', '')), 0)) AS BIGINT) AS markup_tokens
FROM pages GROUP BY page_id
