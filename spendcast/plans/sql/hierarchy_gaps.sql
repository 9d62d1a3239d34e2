-- with: _clean_lines
, walks AS (
    -- No shortest way passes more units than there are; UNION drops what was found before.
    SELECT r.root_bu_id AS root, r.bu_id AS member FROM bu_hierarchy r
), reach AS (
    SELECT * FROM (
        WITH RECURSIVE way AS (
            SELECT root, member FROM walks
            UNION
            SELECT way.root, walks.member FROM way JOIN walks ON way.member = walks.root
        ) SELECT root, member FROM way
    )
), pairs AS (
    SELECT root, member FROM reach UNION SELECT fo_business_unit_id, fo_business_unit_id FROM business_units
), found AS (
    SELECT root, member,
        NOT EXISTS (SELECT 1 FROM bu_hierarchy h WHERE h.root_bu_id = root AND h.bu_id = member) AS missing,
        root <> member AND EXISTS (SELECT 1 FROM reach b WHERE b.root = p.member AND b.member = p.root)
            AND EXISTS (SELECT 1 FROM reach b WHERE b.root = p.root AND b.member = p.member) AS cyclic
    FROM pairs p
)
SELECT root AS root_bu_id, member AS bu_id, missing, cyclic,
    coalesce((SELECT sum(cost) FROM clean_lines l WHERE l.business_unit_id = member), 0) AS cost
FROM found WHERE missing OR cyclic
