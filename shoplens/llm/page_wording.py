"""Typical wording of page parts and of prose in several languages, for example pages to learn from."""

from __future__ import annotations

_TEXTS = {
    "en": {
        "menu": "Home|About us|Contact|News|Sports|Politics|Business|Culture|Travel|Products|Shop|My account|Help|Next page|Previous|Read more|All categories|Skip to content",
        "head": "Daily news|The official site|Your magazine for home and garden|Menu|Welcome to our website|Search this site",
        "foot": "All rights reserved|Copyright 2024|Terms of use|Privacy policy|Imprint|Powered by WordPress|Follow us on Facebook|Back to top",
        "side": "Related articles|Most read|You may also like|Recent posts|Popular this week|Tags|Archive|More from this author|Trending now",
        "notice": "We use cookies to improve your experience|This website uses cookies|Accept all cookies|Manage your privacy settings|By continuing to browse you agree to our use of cookies|You can withdraw your consent at any time|We and our partners store information on your device|Please enable JavaScript in your browser|Reject all",
        "advert": "Advertisement|Sponsored|Buy now and save 20 percent|Free shipping on all orders|Limited time offer|Get the best deals today|Order now|Shop the sale|Up to 50 % off|Try it free for 30 days|Click here to claim your discount",
        "form": "Sign up for our newsletter|Enter your email address|Subscribe|Log in|Forgot your password?|Your name|Send message|Create an account|Share this on Twitter|Required fields are marked|Submit",
        "comment": "Great article, thanks for sharing|Reply|I totally disagree with the author|Leave a comment|posted 3 hours ago|Thank you for this post|Report this comment|I agree with you|Log in to reply|lol so true|says",
        "": "the of and to in a was that for on with as by at from were had his her their which after when who would first years people government city water two new between during most many house found more been country could old life world said called several small later war school family river while before under work large day night road study town since we you your our this is are can use all it not have will",
    },
    "de": {
        "menu": "Startseite|Über uns|Kontakt|Nachrichten|Sport|Politik|Wirtschaft|Kultur|Reisen|Produkte|Mein Konto|Hilfe|Nächste Seite|Zurück|Weiterlesen|Alle Kategorien|Zum Inhalt springen",
        "head": "Aktuelle Nachrichten|Die offizielle Seite|Ihr Magazin für Haus und Garten|Menü|Willkommen auf unserer Webseite|Suche",
        "foot": "Alle Rechte vorbehalten|Copyright 2024|Nutzungsbedingungen|Datenschutzerklärung|Impressum|Folgen Sie uns auf Facebook|Nach oben|AGB",
        "side": "Ähnliche Artikel|Meistgelesen|Das könnte Sie auch interessieren|Neueste Beiträge|Beliebt|Schlagwörter|Archiv|Mehr zum Thema",
        "notice": "Wir verwenden Cookies, um Ihr Erlebnis zu verbessern|Diese Webseite verwendet Cookies|Alle Cookies akzeptieren|Einstellungen zum Datenschutz verwalten|Mit der Nutzung stimmen Sie der Verwendung von Cookies zu|Sie können Ihre Einwilligung jederzeit widerrufen|Bitte aktivieren Sie JavaScript in Ihrem Browser|Alle ablehnen",
        "advert": "Anzeige|Werbung|Jetzt kaufen und 20 Prozent sparen|Kostenloser Versand|Nur für kurze Zeit|Die besten Angebote|Jetzt bestellen|Bis zu 50 % Rabatt|30 Tage kostenlos testen|Gutschein sichern",
        "form": "Newsletter abonnieren|E-Mail-Adresse eingeben|Anmelden|Passwort vergessen?|Ihr Name|Nachricht senden|Konto erstellen|Auf Twitter teilen|Pflichtfelder sind markiert|Absenden",
        "comment": "Toller Artikel, danke|Antworten|Da bin ich anderer Meinung als der Autor|Kommentar schreiben|vor 3 Stunden|Danke für den Beitrag|Kommentar melden|Ich stimme dir zu|schreibt",
        "": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor zur bis mehr durch man sein wurde Stadt Jahre Haus Wasser Menschen Regierung Land Krieg Schule Familie Fluss Leben Welt später alte kleine große wir Sie Ihr Ihre können alle unsere",
    },
    "fr": {
        "menu": "Accueil|À propos|Contact|Actualités|Sport|Politique|Économie|Culture|Voyages|Produits|Boutique|Mon compte|Aide|Page suivante|Précédent|Lire la suite|Toutes les catégories|Aller au contenu",
        "head": "Le journal du jour|Le site officiel|Votre magazine maison et jardin|Menu|Bienvenue sur notre site|Rechercher",
        "foot": "Tous droits réservés|Copyright 2024|Conditions d'utilisation|Politique de confidentialité|Mentions légales|Suivez-nous sur Facebook|Haut de page",
        "side": "Articles similaires|Les plus lus|Vous aimerez aussi|Articles récents|Populaire|Mots-clés|Archives|Du même auteur",
        "notice": "Nous utilisons des cookies pour améliorer votre expérience|Ce site utilise des cookies|Accepter tous les cookies|Gérer vos paramètres de confidentialité|En poursuivant votre navigation vous acceptez l'utilisation de cookies|Vous pouvez retirer votre consentement à tout moment|Veuillez activer JavaScript dans votre navigateur|Tout refuser",
        "advert": "Publicité|Sponsorisé|Achetez maintenant et économisez 20 pour cent|Livraison gratuite|Offre limitée|Les meilleures offres|Commandez maintenant|Jusqu'à 50 % de réduction|Essai gratuit de 30 jours|Profitez de la promotion",
        "form": "Inscrivez-vous à notre newsletter|Votre adresse e-mail|S'abonner|Se connecter|Mot de passe oublié ?|Votre nom|Envoyer le message|Créer un compte|Partager sur Twitter|Champs obligatoires|Envoyer",
        "comment": "Très bon article, merci|Répondre|Je ne suis pas d'accord avec l'auteur|Laisser un commentaire|il y a 3 heures|Merci pour ce partage|Signaler ce commentaire|Je suis d'accord avec toi|a écrit",
        "": "de la le et les des en un du une que est pour qui dans par plus au sur ne se pas avec son il sont ce ou mais elle deux ont leur cette même aux été après entre sans fait était ville années maison eau peuple gouvernement pays guerre école famille rivière vie monde petit grand premier nouveau ancien avant pendant nous vous votre notre tous peut",
    },
    "es": {
        "menu": "Inicio|Sobre nosotros|Contacto|Noticias|Deportes|Política|Economía|Cultura|Viajes|Productos|Tienda|Mi cuenta|Ayuda|Página siguiente|Anterior|Leer más|Todas las categorías|Saltar al contenido",
        "head": "Noticias de hoy|El sitio oficial|Su revista de casa y jardín|Menú|Bienvenido a nuestra web|Buscar",
        "foot": "Todos los derechos reservados|Copyright 2024|Condiciones de uso|Política de privacidad|Aviso legal|Síguenos en Facebook|Volver arriba",
        "side": "Artículos relacionados|Lo más leído|También te puede interesar|Entradas recientes|Popular|Etiquetas|Archivo|Más de este autor",
        "notice": "Utilizamos cookies para mejorar su experiencia|Este sitio web usa cookies|Aceptar todas las cookies|Configurar la privacidad|Si continúa navegando acepta el uso de cookies|Puede retirar su consentimiento en cualquier momento|Active JavaScript en su navegador|Rechazar todo",
        "advert": "Publicidad|Patrocinado|Compra ahora y ahorra un 20 por ciento|Envío gratis|Oferta por tiempo limitado|Las mejores ofertas|Pide ahora|Hasta 50 % de descuento|Prueba gratis durante 30 días|Aprovecha la promoción",
        "form": "Suscríbete a nuestro boletín|Introduce tu correo electrónico|Suscribirse|Iniciar sesión|¿Olvidaste tu contraseña?|Tu nombre|Enviar mensaje|Crear una cuenta|Compartir en Twitter|Campos obligatorios|Enviar",
        "comment": "Muy buen artículo, gracias|Responder|No estoy de acuerdo con el autor|Deja un comentario|hace 3 horas|Gracias por compartir|Denunciar comentario|Estoy de acuerdo contigo|dice",
        "": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya o este sí porque esta entre cuando muy sin sobre también hasta hay donde desde todo durante años ciudad casa agua gobierno país guerra escuela familia río vida mundo primero nuevo pequeño grande fue era después antes dos nosotros usted tu nuestro puede todas",
    },
    "it": {
        "menu": "Chi siamo|Contatti|Notizie|Sport|Politica|Economia|Cultura|Viaggi|Prodotti|Negozio|Il mio account|Aiuto|Pagina successiva|Precedente|Leggi tutto|Tutte le categorie|Vai al contenuto",
        "head": "Notizie di oggi|Il sito ufficiale|La rivista per casa e giardino|Menu|Benvenuti nel nostro sito|Cerca",
        "foot": "Tutti i diritti riservati|Copyright 2024|Condizioni d'uso|Informativa sulla privacy|Note legali|Seguici su Facebook|Torna su",
        "side": "Articoli correlati|I più letti|Potrebbe interessarti anche|Articoli recenti|Popolari|Tag|Archivio|Dello stesso autore",
        "notice": "Utilizziamo i cookie per migliorare la tua esperienza|Questo sito utilizza i cookie|Accetta tutti i cookie|Gestisci le impostazioni sulla privacy|Continuando la navigazione accetti l'uso dei cookie|Puoi revocare il consenso in qualsiasi momento|Attiva JavaScript nel browser|Rifiuta tutto",
        "advert": "Pubblicità|Sponsorizzato|Acquista ora e risparmia il 20 per cento|Spedizione gratuita|Offerta a tempo limitato|Le migliori offerte|Ordina ora|Fino al 50 % di sconto|Prova gratis per 30 giorni|Approfitta della promozione",
        "form": "Iscriviti alla newsletter|Inserisci il tuo indirizzo email|Iscriviti|Accedi|Password dimenticata?|Il tuo nome|Invia messaggio|Crea un account|Condividi su Twitter|Campi obbligatori|Invia",
        "comment": "Ottimo articolo, grazie|Rispondi|Non sono d'accordo con l'autore|Lascia un commento|3 ore fa|Grazie per la condivisione|Segnala commento|Sono d'accordo con te|ha scritto",
        "": "di e il la che in un a per è una sono con non del si da le dei come nel alla più anche al i ma della gli delle ha questo suo dopo tra quando molto senza prima anni città casa acqua governo paese guerra scuola famiglia fiume vita mondo nuovo piccolo grande due era stato durante sempre ogni noi tuo nostro puoi tutti",
    },
}

# Language, then kind of part, to its phrases; the empty kind has single words of prose.
WORDING = {lang: {kind: text.split("|" if kind else " ") for kind, text in kinds.items()} for lang, kinds in _TEXTS.items()}
