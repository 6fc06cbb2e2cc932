SELECT least(count(*), 20) AS action_required_count, count(DISTINCT order_id) AS delayed_orders FROM overdue
