FROM $project_rename WHERE date IS NOT NULL
