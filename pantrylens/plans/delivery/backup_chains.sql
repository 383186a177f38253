WITH RECURSIVE backups AS (
    SELECT DISTINCT ON (a.supplier_id) a.supplier_id AS id, b.supplier_id AS backup
    FROM located_suppliers a JOIN located_suppliers b ON b.supplier_id <> a.supplier_id
    ORDER BY a.supplier_id, $miles, b.supplier_id
),
links AS (
    SELECT x.id, x.backup, y.backup = x.id AS mutual FROM backups x JOIN backups y ON y.id = x.backup
),
walks AS (
    SELECT id AS supplier_id, backup AS backup_supplier_id, 0::BIGINT AS hops, links.* FROM links
    UNION ALL
    SELECT supplier_id, backup_supplier_id, hops + 1, links.*
    FROM walks JOIN links ON links.id = walks.backup
    WHERE NOT walks.mutual
)
SELECT supplier_id, backup_supplier_id, least(id, backup) AS root_supplier_id, hops,
       count(*) OVER (PARTITION BY least(id, backup)) AS group_size
FROM walks
WHERE mutual
