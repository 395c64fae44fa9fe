SELECT amount_sum, amount_min, amount_max, amount_avg FROM ${purchase_amount_summary}
