SELECT row_no, cell(id_client) AS id_client, cell(nom) AS nom, cell(prenom) AS prenom, cell(email) AS email,
       cell(date_naissance) AS date_naissance, cell(sexe) AS sexe, cell(ville) AS ville, cell(telephone) AS telephone,
       cell(date_inscription) AS date_inscription, cell(canal_acquisition) AS canal_acquisition
FROM raw_clients
