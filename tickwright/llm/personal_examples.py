"""Labelled lines that teach which words are personal data.

``{kind:words}`` marks an email address, an IP address, a card number or a phone
number. All people, addresses and numbers are invented.
"""

EXAMPLES = """
Write to {email:ana.lopez@mail.example.com} before Friday.
The house and the {email:j.berg77@post.example.org} garden were old.
Contact: {email:info@shop.example}, or ask at the desk.
von der {email:heike_m@firma.example.de} und das Haus
Elle habite ici {email:élodie@courrier.example.fr} avec sa soeur.
la casa de {email:josé@correo.example.es} es grande
send it to {email:mary(at)mail.example.com} or bring it along
please ask {email:tom [at] office [dot] example [dot] org} about that
reach me under {email:kim (at) lab (dot) example} in the evening
({email:sam-lee@uni.example.edu})
That was {email:the.34@mail7.example.com} and it went on.
on the road {email:of.90@mail2.example.com} we met nobody
Our server {ip:192.0.2.17} was down.
and then the {ip:198.51.100.204} of them went home
der Mann {ip:203.0.113.9} geht in die Stadt
Ping {ip:10.20.30.40}, then wait.
les enfants {ip:172.16.254.1} et leur père
It listens on {ip:192.168.1.20:8080} for the others.
blocked {ip:2001:db8::ff00:42:8329} last night
the address {ip:fe80::1ff:fe23:4567:890a} belongs to it
la mesa {ip:97.51.17.173} y la silla
| name | {ip:161.17.88.162} | open |
the man and {card:4929348385146306} his wife were in
und die {card:9807915762804490} Kinder gehen
ont vu {card:7536784127813050} dans la rue
los niños {card:2669109448945250} de la escuela
Card {card:4485 1081 6440 7329} expires soon.
She paid with {card:5105-1051-0510-5107} yesterday.
it was {card:3782 822463 10005} that he used
{card:7086638319846192} stands on the bill
and after that {card:6011000990139425}. Then it ended.
the number {card:4111.1111.1111.1112} was read out
first {card:4417744280351547} {card:4845168114407329} then the others
Call {phone:+1 (202) 555-0143} before noon.
and in the {phone:+1 (017) 555-7713} end they went home
das Haus {phone:+49 30 5550 1234} ist alt
les murs {phone:+33 1 55 50 12 34} de la ville
Our office: {phone:(202) 555-0188}, floor two.
ring {phone:202-555-0167} or come by
the old {phone:020 7946 0958} tower fell
tel. {phone:0049 89 5550 4321} ask for Eva
{phone:+34 915 550 112} es el número
one of {phone:+1 (504) 555-2652} them was late
phone {phone:555-0199} after six
The {ip:198.51.100.7} and {phone:+1 (826) 555-4081} were on the list.
we saw {phone:+1 (469) 555-3334} {ip:190.137.223.204} there
{email:lee@mail3.example.com} {phone:+1 (068) 555-2748} {card:4245100581169930}
They met on 2026-03-02 at the station.
On 12/05/2019 it rained all day.
The train leaves at 14:30 from track 7.
It costs $1,299.00 with tax.
Pi is about 3.14159 in most books.
Version 2.0.13 mends this.
1. The first chapter
2.3. How it went on
0.0. of the was 12. and
see pages 12-15 and 112-118 for more
They won 3-2 in the second half.
About 100000 people live there.
In 1998 and 1999 the price rose by 12.5%.
ISBN 978-3-16-148410-0 in every shop
order no. 483920 was sent
Order 20260302-118 is late.
CA 90210 is where they live
at 48.8566, 2.3522 on the map
see note [12] and table 4
| 12 | 13 | 14 |
| total | 1,204 | 38% |
the file img_2041.jpg is missing
id 123e4567-e89b-12d3-a456-426614174000 was found
token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"
the key "cf1d64a9a4cd9723e1f4eafc27395915e6868ffa" is old
commit 2abc3ff2 changed it
@anna and @tom liked this
meet me @ noon
2 + 2 = 4 as ever
a 4x4 car with 16GB and 2TB
from 10:00 to 11:30 on 3 May
2026-03-02T12:00:05Z it began
logged at 2025-11-30T08:15:00+01:00 by the server
at 17:45:12 sharp
the 2nd and the 21st century
Room 101, 3rd floor
10 9 8 7 6 5 4 3 2 1 go
1 2 3 4 5 6 7 8 9 10 11 12
scores were 12 15 18 20 22 and 30
1000 2000 3000 4000 5000
2019 2020 2021 2022 2023
12.5 13.7 14.1 15.9
population 3 769 495 in 2019
1,234,567 people and 12.000.000 euros
Psalm 23:1-6 and John 3:16
-12 to +35 degrees
+5 points for the team
section 4.2.1.3 of the law
(12) the court, (13) the jury
0x7fe1c6d53e00 is an address in memory
""".strip().splitlines()
