-- What is served about each project: one row per entry of its document.
-- project_paths has every project that resolves in the resource tree, with its organization and folders.
SELECT projectid, 'organization' AS entry, org_name AS value
FROM project_paths
UNION ALL
SELECT projectid, concat('folder_', folder.level), folder.name -- 1 is directly under the organization
FROM (SELECT projectid, explode(folders) AS folder FROM project_paths)
UNION ALL
-- Labels of the project's own inventory record; of a repeated key, the last entry counts.
SELECT projectid, concat('label.', label.key), max_by(label.value, place)
FROM (SELECT i.projectid, posexplode(i.labels) AS (place, label)
      FROM resource_inventory i LEFT SEMI JOIN project_paths p ON p.projectid = i.projectid
      WHERE i.target_kind = 'project' AND i.resourceid = i.projectid AND i.zone IS NULL AND i.sub_resource_id IS NULL)
WHERE label.key IS NOT NULL
GROUP BY projectid, label.key
