-- needs: reconciled_orders
SELECT DISTINCT order_id, transaction_id, tracking_session_id, checkout_type, track_time, visitor_id, site,
       unnest(target).kind AS target_type, unnest(target).id AS target_num
FROM (
    SELECT *, list_concat(
        [{'kind': 'L1', 'id': id_l1}, {'kind': 'L2', 'id': id_l2}, {'kind': 'L3', 'id': id_l3}],
        list_transform(coalesce(deals, []), lambda d: {'kind': 'DEAL', 'id': d})) AS target
    FROM reconciled_orders
)
