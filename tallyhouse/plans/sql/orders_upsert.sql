-- uses: latest_updates
FROM shop_orders ANTI JOIN latest_updates USING (order_id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, received_at) FROM latest_updates
