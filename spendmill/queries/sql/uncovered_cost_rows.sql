SELECT count(compartmentid) FILTER (compartment_id IS NULL) AS uncovered_rows,
       count(DISTINCT compartmentid) FILTER (compartment_id IS NULL) AS uncovered_ids,
       count(*) FILTER (compartmentid IS NULL) AS rows_without_id,
       count(compartment_id) AS covered_rows
FROM cost_rows LEFT JOIN compartments ON compartment_id = compartmentid
