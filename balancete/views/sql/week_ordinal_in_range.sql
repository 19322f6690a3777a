SELECT shop_id, monday AS week_start, week_no FROM range_weeks
