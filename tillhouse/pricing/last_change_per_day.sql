SELECT * FROM ${usable_changes}
QUALIFY stage_no = max(stage_no) OVER (PARTITION BY product_id, valid_from)
