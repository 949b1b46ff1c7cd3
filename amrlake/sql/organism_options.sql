SELECT DISTINCT organism FROM records
