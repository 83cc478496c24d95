SELECT element, valeur, etat FROM status
