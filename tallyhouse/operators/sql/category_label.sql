-- uses: clean_products
SELECT product_category_name, category_en, count(*) AS product_rows FROM clean_products GROUP BY ALL
