WITH RECURSIVE walk AS (
    SELECT webid, '' AS parent_webid, kind, coalesce(name, '') AS name, 0 AS depth,
        webid AS root_webid, coalesce(name, '') AS path, []::VARCHAR[] AS ancestors
    FROM plant_elements
    WHERE parent_webid IS NULL
    UNION ALL
    SELECT child.webid, child.parent_webid, child.kind, coalesce(child.name, ''), depth + 1,
        root_webid, path || '/' || coalesce(child.name, ''), list_append(ancestors, walk.webid)
    FROM walk JOIN plant_elements AS child ON child.parent_webid = walk.webid
)
SELECT * FROM walk
