FROM $project_rename WHERE product_id IS NOT NULL AND category_id IS NOT NULL
