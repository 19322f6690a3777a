WITH RECURSIVE climbs AS (
    SELECT shop_id AS member, shop_id, parent_id, [shop_id] AS path FROM shops
    UNION ALL
    SELECT member, shops.shop_id, shops.parent_id, list_append(path, shops.shop_id)
    FROM climbs JOIN shops ON shops.shop_id = climbs.parent_id
    WHERE NOT list_contains(path, shops.shop_id)
),
own AS (
    SELECT shop_id AS member, sum(purchase) AS p, sum(cost) AS c, sum(receipt) AS r FROM ledger GROUP BY shop_id
)
SELECT shop_id, count(*) AS members, max(len(path) - 1)::INT AS depth, coalesce(sum(p), 0) AS purchases,
    coalesce(sum(c), 0) AS costs, coalesce(sum(r), 0) AS receipts, receipts - purchases - costs AS balance
FROM climbs LEFT JOIN own USING (member)
GROUP BY shop_id
