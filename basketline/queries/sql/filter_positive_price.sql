FROM $project_rename WHERE price > 0
