SELECT * FROM installs WHERE updated_at >= '2023-12-31'
