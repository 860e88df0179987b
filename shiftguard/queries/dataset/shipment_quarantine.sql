-- uses: checked_cells
SELECT shipment_id,
       list_sort(coalesce(list(DISTINCT column_name) FILTER (missing), [])) AS missing_columns,
       list_sort(coalesce(list(DISTINCT column_name) FILTER (broken), [])) AS bad_columns,
       count(DISTINCT row_no) AS n_copies
FROM checked_cells
WHERE broken OR missing AND NOT optional
GROUP BY shipment_id
