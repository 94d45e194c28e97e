SELECT * FROM installs WHERE app_name = 'main-app'
