FROM ({{cleaned_bronze}})
