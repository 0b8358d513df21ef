-- uses: brick_rule_candidates
SELECT product_id, brick_code, rule AS matched_rule FROM brick_rule_candidates WHERE chosen
