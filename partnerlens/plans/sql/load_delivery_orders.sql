-- Every stored row of delivery_orders, in its declared columns.
SELECT order_id, order_ref, store_id, store_name, city, user_id, order_date, state, menu_price, gmv_local, gmv_eur, refunded, is_first_order, is_honey, is_bad, is_late_delivery, is_late_pickup, delivery_minutes, courier_minutes, incentive_local, platform_spend_am_spend, platform_spend_liquidity, platform_spend_marketing, platform_spend_user_lifecycle, platform_spend_merchant_lifecycle, platform_spend_other, merchant_spend_am_spend, merchant_spend_liquidity, merchant_spend_marketing, merchant_spend_user_lifecycle, merchant_spend_merchant_lifecycle, merchant_spend_other FROM delivery_orders
