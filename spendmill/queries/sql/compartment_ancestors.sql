SELECT below.id AS compartment_id, ancestor_id, below.level - above.level AS distance,
       above.level AS ancestor_level, name AS ancestor_name
FROM (SELECT id, level, unnest(lineage) AS ancestor_id FROM tree) AS below
JOIN tree AS above ON above.id = ancestor_id
JOIN compartments ON compartments.compartment_id = ancestor_id
