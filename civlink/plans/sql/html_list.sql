-- Each conversation's turns as one HTML list.
SELECT conv_id,
       '<ul>' || chr(10) || coalesce(string_agg('<li>' || replace(replace(replace(text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</li>' || chr(10), ''
                                   ORDER BY turn ASC NULLS LAST, text), '') || '</ul>' AS html
FROM conversations GROUP BY conv_id
