-- uses: clean_products
SELECT product_id, product_category_name, product_category_name_english FROM clean_products
