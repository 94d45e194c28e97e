SELECT * FROM {{managed_repos}} WHERE repo NOT IN (SELECT repo FROM repo_files WHERE path = '.manual-templates')
