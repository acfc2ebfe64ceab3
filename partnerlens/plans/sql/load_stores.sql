-- Every stored row of stores, in its declared columns.
SELECT store_id, store_name, city, country, partner, status, lifecycle FROM stores
