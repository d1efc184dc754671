SELECT product_id, category_id, name, price, date FROM $clean_feed
