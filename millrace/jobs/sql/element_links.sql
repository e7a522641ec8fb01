SELECT kind AS entity_type, webid, link.key AS rel, link.value AS href
FROM (SELECT kind, webid, unnest(map_entries(links)) AS link FROM plant_elements)
WHERE link.value IS NOT NULL
